-- Final table of the current-fire stream: that of the batch job over all payloads.
{fire_increment}
