-- Final table of the AQI stream: that of the batch job over all payloads.
{aqi_increment}
