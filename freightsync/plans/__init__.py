"""Load specs and the plans built from them: batches, backlogs, drains and reports."""
