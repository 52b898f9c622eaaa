"""Flight bookings: profiling, ambiguous-date repair, row validation, star loading, reports
and dashboard measures."""
