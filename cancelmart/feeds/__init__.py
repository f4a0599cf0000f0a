"""Jobs on the raw feeds: landing, current state, status history, promotions and arrival times."""
