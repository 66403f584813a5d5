-- uses: past_footprints
FROM past_footprints WHERE fecha_proceso IN (DATE '2024-04-15', DATE '2024-05-15', DATE '2024-06-15')
