-- Final table of the weather stream: that of the batch job over all payloads.
{weather_increment}
