-- uses: footprint_daily_job, previous_day_footprint
SELECT rut, rutdv, segmento, razon_social, voz, bam, m2m, stb, adsl, fo, tv,
       NULL::INTEGER AS sspp, NULL::INTEGER AS fijo_sspp, NULL::INTEGER AS dig_sspp, NULL::INTEGER AS dig_fijo,
       * EXCLUDE (rut, rutdv, segmento, razon_social, voz, bam, m2m, stb, adsl, fo, tv)
FROM (SELECT * FROM footprint_daily_job
      UNION ALL
      SELECT *, '2024', '06', '14' FROM previous_day_footprint)
