"""Jobs on the trips table: demand, delays and passenger feedback."""
