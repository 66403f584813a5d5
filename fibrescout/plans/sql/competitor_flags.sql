SELECT DISTINCT id_direccion, coalesce(ind_claro, 0) AS claro, coalesce(ind_entel, 0) AS entel,
       coalesce(ind_gtd, 0) AS gtd, coalesce(ind_mundopacifico, 0) AS mundo, coalesce(ind_telsur, 0) AS telsur,
       coalesce(ind_vtr, 0) AS vtr, coalesce(ind_wom, 0) AS wom, ind_competencia AS competencia,
       (entel <> 0 OR mundo <> 0 OR wom <> 0)::INTEGER AS mes_gratis
FROM rival_coverage
WHERE date_trunc('month', load_date) = DATE '2024-06-01'
