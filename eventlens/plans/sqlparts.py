"""DuckDB SQL fragments shared by the reference queries that check the jobs.

Each fragment is a SELECT over a raw table registered under its own name and mirrors one
parser of ``eventlens.operators.ingest``.
"""

# Leading and trailing characters up to U+0020, as the parsers trim them.
TRIM = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
INT = r"CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+$') THEN try_cast({x} AS BIGINT) END"


def trim(x: str) -> str:
    return TRIM.format(x=x)


def strict_int(x: str) -> str:
    return INT.format(x=x)


ACCESS_LOG = f"""
SELECT arrival_id, ip, user_id, event_time, method, url FROM (
  SELECT arrival_id, len(p) AS n, {trim('p[1]')} AS ip, {trim('p[2]')} AS user_id,
         try_strptime({trim('p[4]')}, '%d/%m/%Y:%H:%M:%S') AS event_time,
         {trim('p[6]')} AS method, {trim('p[7]')} AS url
  FROM (SELECT arrival_id, string_split(value, ' ') AS p FROM access_log_lines)
) WHERE n >= 7 AND event_time IS NOT NULL
"""

AD_CLICKS = f"""
SELECT arrival_id, user_id, ad_id, province, city, make_timestamp(secs * 1000000) AS event_time FROM (
  SELECT arrival_id, len(p) AS n, {strict_int(trim('p[1]'))} AS user_id, {strict_int(trim('p[2]'))} AS ad_id,
         {trim('p[3]')} AS province, {trim('p[4]')} AS city, {strict_int(trim('p[5]'))} AS secs
  FROM (SELECT arrival_id, string_split(value, ',') AS p FROM ad_click_lines)
) WHERE n >= 5 AND user_id IS NOT NULL AND ad_id IS NOT NULL AND secs IS NOT NULL
"""

USER_BEHAVIOR = f"""
SELECT arrival_id, user_id, product_id, category_id, behavior, make_timestamp(secs * 1000000) AS event_time, session_id FROM (
  SELECT arrival_id, len(p) AS n, {strict_int(trim('p[1]'))} AS user_id, {strict_int(trim('p[2]'))} AS product_id,
         {strict_int(trim('p[3]'))} AS category_id, {trim('p[4]')} AS behavior,
         {strict_int(trim('p[5]'))} AS secs, {trim('p[6]')} AS session_id
  FROM (SELECT arrival_id, string_split(value, ',') AS p FROM behavior_lines)
) WHERE n >= 6 AND user_id IS NOT NULL AND product_id IS NOT NULL AND category_id IS NOT NULL AND secs IS NOT NULL
"""

PAGE_VIEWS = f"SELECT * FROM ({USER_BEHAVIOR}) WHERE behavior = 'P'"

# A JSON text as DuckDB reads it; invalid text gives NULL.
_JSON = "CASE WHEN json_valid(value) THEN value::JSON END"

SENSOR_DT = f"""
SELECT record_id, event_time, country, temperature FROM (
  SELECT record_id,
         CASE WHEN regexp_matches(dt, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
              THEN try_strptime(dt, '%Y-%m-%d %H:%M:%S') END AS event_time,
         {trim('cc')} AS country,
         try_cast(temp AS DOUBLE) AS temperature
  FROM (SELECT record_id, json_extract_string(j, '$.dt') AS dt, json_extract_string(j, '$.countryCode') AS cc,
               json_extract_string(j, '$.temperature') AS temp
        FROM (SELECT record_id, {_JSON} AS j FROM sensor_dt_json) WHERE json_type(j) = 'OBJECT')
) WHERE event_time IS NOT NULL AND country IS NOT NULL AND temperature IS NOT NULL
"""

SENSOR_EPOCH = f"""
SELECT record_id, event_time, event_time + INTERVAL 8 HOUR AS local_time, country, temperature FROM (
  SELECT record_id, make_timestamp({strict_int('ts')} * 1000) AS event_time, {trim('cc')} AS country,
         try_cast(temp AS DOUBLE) AS temperature
  FROM (SELECT record_id, json_extract_string(j, '$.timestamp') AS ts, json_extract_string(j, '$.countryCode') AS cc,
               json_extract_string(j, '$.temperature') AS temp
        FROM (SELECT record_id, {_JSON} AS j FROM sensor_epoch_json) WHERE json_type(j) = 'OBJECT')
) WHERE event_time IS NOT NULL AND country IS NOT NULL AND temperature IS NOT NULL
"""

# When each message of a site was published; a message that names no site has none.
SITE_SIGNS = f"""
SELECT timezone('UTC', published_at) AS sent, CASE WHEN json_type(j, '$.site') = 'VARCHAR' THEN json_extract_string(j, '$.site') END AS site
FROM (SELECT published_at, {_JSON} AS j FROM sensor_epoch_json)
"""

ENVELOPES = f"""
SELECT record_id, timezone('UTC', published_at) AS published_at, json_extract_string(j, '$.dt') AS dt,
       json_extract_string(j, '$.countryCode') AS country_code, json_extract(j, '$.data') AS data
FROM (SELECT record_id, published_at, {_JSON} AS j FROM score_envelopes)
WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'
"""

ELEMENTS = f"""
SELECT record_id, published_at, dt, country_code, (g.i - 1)::INTEGER AS pos, json_extract(data, '$[' || (g.i - 1) || ']') AS element
FROM ({ENVELOPES}) e, LATERAL (SELECT unnest(generate_series(1, json_array_length(e.data)::BIGINT)) AS i) g
"""

FLAT_ELEMENTS = f"""
SELECT record_id, pos, dt, country_code,
       CASE WHEN json_type(element, '$.type') <> 'NULL' THEN json_extract_string(element, '$.type') END AS type,
       try_cast(json_extract_string(element, '$.score') AS DOUBLE) AS score,
       CASE WHEN json_type(element, '$.level') <> 'NULL' THEN json_extract_string(element, '$.level') END AS level
FROM ({ELEMENTS})
"""
