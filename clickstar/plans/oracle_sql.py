"""Building blocks of the SQL that states what each report returns, run by the tests on DuckDB.

Each report module states, next to its code, plain join-then-group SQL for
what it returns with its default arguments. These fragments give the current
rows of each fact (latest delivery per fact key) for that SQL.
"""

CURRENT_CLICKS_SQL = (
    "SELECT * FROM factlinkclicks "
    "QUALIFY row_number() OVER (PARTITION BY clickfactkey ORDER BY loaded_at DESC) = 1"
)

CURRENT_VISITS_SQL = (
    "SELECT * FROM factpagevisits "
    "QUALIFY row_number() OVER (PARTITION BY pagevisitfactkey ORDER BY loaded_at DESC) = 1"
)

# Both current facts as CTEs named c (clicks) and v (visits).
WITH_CURRENT = f"WITH c AS ({CURRENT_CLICKS_SQL}), v AS ({CURRENT_VISITS_SQL}) "
