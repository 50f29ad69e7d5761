SELECT table_name, column_name, normalized, count(*) AS variants, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT table_name, column_name, value, n, lower(regexp_replace(value, '^[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) AS normalized
  FROM (
    SELECT table_name, column_name, value, count(*) AS n FROM (
      SELECT 'voyages' AS table_name, 'ship_name' AS column_name, ship_name AS value FROM voyages WHERE ship_name IS NOT NULL
      UNION ALL SELECT 'voyages', 'home_port', home_port FROM voyages WHERE home_port IS NOT NULL
      UNION ALL SELECT 'stations', 'station_code', station_code FROM stations WHERE station_code IS NOT NULL
      UNION ALL SELECT 'stations', 'site_name', site_name FROM stations WHERE site_name IS NOT NULL
      UNION ALL SELECT 'stations', 'unit', unit FROM stations WHERE unit IS NOT NULL
    ) GROUP BY ALL
  )
) GROUP BY table_name, column_name, normalized HAVING count(*) > 1
