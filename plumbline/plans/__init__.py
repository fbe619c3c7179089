"""End-to-end jobs that run the audits over shared stages and publish the results."""
