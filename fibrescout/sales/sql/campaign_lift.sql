-- uses: first_billed, keyed_calls
WITH members AS (
    SELECT campaign, rut10, min(start_date) AS start_date, min(segmento) AS segmento,
           coalesce(bool_or(control_ind = 1), false) AS control
    FROM campaign_members
    WHERE campaign IS NOT NULL AND rut10 IS NOT NULL AND start_date IS NOT NULL
    GROUP BY campaign, rut10),
followed AS (
    SELECT *,
           EXISTS (FROM keyed_calls c WHERE c.rut = rut10 AND c.campaign = m.campaign
                                        AND call_date BETWEEN start_date AND start_date + 60) AS reached,
           EXISTS (FROM first_billed WHERE rut = rut10 AND sale_date BETWEEN start_date AND start_date + 60) AS bought
    FROM members m),
counts AS (
    SELECT campaign, segmento, count(*) FILTER (NOT control AND reached) AS called,
           count(*) FILTER (NOT control AND NOT reached) AS uncalled, count(*) FILTER (control) AS controls,
           count(*) FILTER (NOT control AND reached AND bought) AS called_uptake,
           count(*) FILTER (control AND bought) AS control_uptake
    FROM followed GROUP BY campaign, segmento),
intervals AS (
    SELECT *, 1.96::DOUBLE AS z, nullif(called, 0) AS n, nullif(controls, 0) AS m,
           called_uptake / n AS p, control_uptake / m AS q,
           (p + z * z / (2 * n)) / (1 + z * z / n) AS p_centre, (q + z * z / (2 * m)) / (1 + z * z / m) AS q_centre,
           z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS p_margin,
           z * sqrt(q * (1 - q) / m + z * z / (4 * m * m)) / (1 + z * z / m) AS q_margin
    FROM counts)
SELECT campaign, segmento, called, uncalled, controls, called_uptake, control_uptake, p - q AS lift,
       lift - sqrt((p - p_centre + p_margin) ** 2 + (q_centre + q_margin - q) ** 2) AS lift_low,
       lift + sqrt((p_centre + p_margin - p) ** 2 + (q - q_centre + q_margin) ** 2) AS lift_high
FROM intervals
