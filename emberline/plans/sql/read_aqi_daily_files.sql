-- Landed AQI lines with the file's day; the fields stay raw text.
SELECT try_strptime(regexp_extract(source_file, '(?:^|/)([0-9]{8})/[^/]*$', 1), '%Y%m%d')::DATE AS date,
  valid_date, aqsid, site_name, parameter_name, reporting_units, value, averaging_period,
  data_source, aqi, aqi_category, latitude, longitude, full_aqsid
FROM aqi_file_lines
