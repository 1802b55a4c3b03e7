"""Core KPIs: daily per song, daily per genre, and hourly."""
