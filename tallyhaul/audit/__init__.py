"""Write, update and query the audit trail of runs and their stages."""
