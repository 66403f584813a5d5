SELECT id_avba AS identificador, estado_hp AS estado_despliegue,
       try_cast(nullif(nullif(part.y, ''), '0000') || '-' || coalesce(nullif(part.m, ''), '1')
                || '-' || coalesce(nullif(part.d, ''), '1') AS DATE) AS fecha_liberacion,
       ceil((DATE '2024-06-15' - fecha_liberacion) / 7)::INTEGER AS semanas_liberacion
FROM (SELECT *, regexp_extract(trim(fecha_liberacion_hp, ' '),
                               '(?s)^([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?$',
                               ['y', 'm', 'd']) AS part
      FROM rollout_projects)
