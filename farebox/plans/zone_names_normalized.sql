WITH z AS (
  SELECT location_id, trim(regexp_replace(nfc_normalize(borough), '\s+', ' ', 'g')) AS borough,
         trim(regexp_replace(nfc_normalize(zone), '\s+', ' ', 'g')) AS zone,
         trim(regexp_replace(nfc_normalize(service_zone), '\s+', ' ', 'g')) AS service_zone
  FROM zone_lookup
),
t AS (
  SELECT location_id,
    CASE WHEN upper(borough) = borough AND lower(borough) <> borough AND borough <> 'N/A'
         THEN array_to_string(list_transform(string_split(borough, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') ELSE borough END AS borough,
    CASE WHEN upper(zone) = zone AND lower(zone) <> zone AND zone <> 'N/A'
         THEN array_to_string(list_transform(string_split(zone, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') ELSE zone END AS zone,
    CASE WHEN upper(service_zone) = service_zone AND lower(service_zone) <> service_zone AND service_zone <> 'N/A'
         THEN array_to_string(list_transform(string_split(service_zone, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') ELSE service_zone END AS service_zone
  FROM z
)
SELECT location_id,
  CASE WHEN borough = '' OR lower(borough) IN ('n/a', 'unknown') THEN NULL ELSE borough END AS borough,
  CASE WHEN zone = '' OR lower(zone) IN ('n/a', 'unknown') THEN NULL ELSE zone END AS zone,
  CASE WHEN service_zone = '' OR lower(service_zone) IN ('n/a', 'unknown') THEN NULL ELSE service_zone END AS service_zone
FROM t
