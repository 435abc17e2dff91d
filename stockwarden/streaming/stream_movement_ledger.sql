SELECT * FROM ${booked_changes}
