-- A day earlier the same loads are read, so only the two columns that follow the calendar differ.
-- uses: footprint
SELECT * REPLACE (ceil((DATE '2024-06-14' - fecha_liberacion) / 7)::INTEGER AS semanas_liberacion,
                  DATE '2024-06-14' AS fecha_proceso)
FROM footprint
