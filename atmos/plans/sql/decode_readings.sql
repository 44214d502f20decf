-- Typed readings decoded from the clean topic's JSON messages.
WITH msgs AS (
  SELECT "offset", "partition", "timestamp" AS log_time, decode(value) AS v,
         coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END, false) AS ok
  FROM reading_messages
), decoded AS (
  SELECT "offset", "partition", log_time,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.city') = 'VARCHAR' THEN json_extract_string(v, '$.city') END END AS city,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.state') = 'VARCHAR' THEN json_extract_string(v, '$.state') END END AS state,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.timestamp') = 'VARCHAR' THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$.timestamp') AS TIMESTAMPTZ)) END END AS timestamp,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.aqi') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.aqi') AS INTEGER) END END AS aqi,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.pollutant') = 'VARCHAR' THEN json_extract_string(v, '$.pollutant') END END AS pollutant,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.temperature') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.temperature') AS INTEGER) END END AS temperature,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.air_pressure') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.air_pressure') AS INTEGER) END END AS air_pressure,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.humidity') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.humidity') AS INTEGER) END END AS humidity,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.wind_speed') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.wind_speed') AS DOUBLE) END END AS wind_speed,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.wind_direction') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.wind_direction') AS INTEGER) END END AS wind_direction
  FROM msgs
)
SELECT "offset", "partition", city, state, timestamp, aqi, pollutant, temperature, air_pressure, humidity, wind_speed, wind_direction FROM decoded
