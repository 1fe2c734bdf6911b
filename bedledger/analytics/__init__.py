"""Reports, audits and analyses computed from the stored tables and feeds."""
