"""Domain-agnostic DataFrame operators.

Each takes DataFrames and column names and returns a lazy DataFrame; none
collects data to the driver. Modules: ``cleaning`` (sentinels, units,
quarantine), ``metrics`` (top-k, leaders, shares, quantiles), ``lifecycle``
(state logs, as-of lookups, points), ``periods`` (coverage, before/after),
``sessions`` (funnels and visit summaries), ``orders`` (recipes, modifiers,
fulfilment) and ``baskets`` (item sets).
"""
