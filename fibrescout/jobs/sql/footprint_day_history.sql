-- uses: footprint_daily_job, previous_day_footprint
SELECT * FROM footprint_daily_job
UNION ALL
SELECT *, '2024', '06', '14' FROM previous_day_footprint WHERE segmento = 'MEDIANA'
