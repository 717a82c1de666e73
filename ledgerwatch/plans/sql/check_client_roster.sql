WITH r AS (
  SELECT client_id, role,
    nullif(trim(regexp_replace(tax_id, '[\t\x{00A0}]', '', 'g')), '') AS tid,
    trim(regexp_replace(client_tax_id, '[\t\x{00A0}]', '', 'g')) AS own
  FROM client_roster
)
SELECT client_id,
  coalesce(bool_or(role = '9'), false) AS has_principal,
  count(tid) > count(DISTINCT tid) AS repeated_tax_id,
  coalesce(bool_or(tid = own), false) AS own_id_present
FROM r GROUP BY client_id
