"""Models trained on logs: levels, incidents, host profiles, volumes and message templates."""
