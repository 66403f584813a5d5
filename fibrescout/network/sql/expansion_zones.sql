-- uses: unserved_entries
WITH RECURSIVE tenants AS (
    SELECT rut, floor(latitude * 1000)::INTEGER AS cell_y, floor(longitude * 1000)::INTEGER AS cell_x
    FROM unserved_entries WHERE rut IS NOT NULL),
cells AS (SELECT DISTINCT cell_y, cell_x FROM tenants),
reach(from_y, from_x, cell_y, cell_x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM cells
    UNION
    SELECT from_y, from_x, c.cell_y, c.cell_x
    FROM reach r
    JOIN cells c ON c.cell_y BETWEEN r.cell_y - 1 AND r.cell_y + 1 AND abs(c.cell_x - r.cell_x) <= 1)
SELECT from_y AS cell_y, from_x AS cell_x, min(t.cell_y) AS zone_y,
       first(t.cell_x ORDER BY t.cell_y, t.cell_x) AS zone_x,
       count(DISTINCT (t.cell_y, t.cell_x)) AS zone_cells, count(DISTINCT rut) AS zone_companies
FROM reach JOIN tenants t USING (cell_y, cell_x)
GROUP BY from_y, from_x
