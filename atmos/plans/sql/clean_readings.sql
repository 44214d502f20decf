-- Flat readings of the raw feed's nested poll responses.
WITH msgs AS (
  SELECT "offset", "partition", decode(value) AS v,
         coalesce(CASE WHEN json_valid(decode(value)) THEN json_type(decode(value)) = 'OBJECT' END, false) AS ok
  FROM feed_messages
), decoded AS (
  SELECT "offset", "partition",
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.city') = 'VARCHAR' THEN json_extract_string(v, '$.data.city') END END AS city,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.state') = 'VARCHAR' THEN json_extract_string(v, '$.data.state') END END AS state,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.current.pollution.ts') = 'VARCHAR' THEN timezone('UTC', TRY_CAST(json_extract_string(v, '$.data.current.pollution.ts') AS TIMESTAMPTZ)) END END AS timestamp,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.current.pollution.aqius') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.data.current.pollution.aqius') AS INTEGER) END END AS aqi,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.current.pollution.mainus') = 'VARCHAR' THEN json_extract_string(v, '$.data.current.pollution.mainus') END END AS pollutant,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.current.weather.tp') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.data.current.weather.tp') AS INTEGER) END END AS temperature,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.current.weather.pr') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.data.current.weather.pr') AS INTEGER) END END AS air_pressure,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.current.weather.hu') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.data.current.weather.hu') AS INTEGER) END END AS humidity,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.current.weather.ws') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.data.current.weather.ws') AS DOUBLE) END END AS wind_speed,
         CASE WHEN ok THEN CASE WHEN json_type(v, '$.data.current.weather.wd') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(v, '$.data.current.weather.wd') AS INTEGER) END END AS wind_direction
  FROM msgs
)
SELECT "offset", "partition", city, state, timestamp, aqi, pollutant, temperature, air_pressure, humidity, wind_speed, wind_direction FROM decoded
