"""Query plans: the warehouse model, metrics, label analyses, quality checks,
refreshes, storage and history.  Each function takes and returns DataFrames."""
