-- One row per report and rival, saying whether that rival is present.
SELECT id_direccion, date_trunc('month', load_date)::DATE AS load_month,
       unnest(['claro', 'entel', 'gtd', 'mundo', 'telsur', 'vtr', 'wom']) AS rival,
       coalesce(unnest([ind_claro, ind_entel, ind_gtd, ind_mundopacifico, ind_telsur, ind_vtr, ind_wom]), 0) <> 0
           AS present
FROM rival_coverage
WHERE id_direccion IS NOT NULL
