"""DataFrame transformations, independent of storage paths and file formats.

Common inputs, by the names used throughout:

* ``funds``: the cleaned fund master, one row per ``amfi_code``.
* ``prices``: ``amfi_code``, ``date`` and a positive ``nav``, one row per fund and day.
* ``returns``: prices with ``daily_return``, which is null on a fund's first day.
* ``benchmarks``: ``index_name``, ``date`` and ``close_value``, one row per index and day.
* ``transactions`` and ``holdings``: the cleaned datasets.

Prices have one row per day, so the date range bounds the size of a per-fund window partition. Transactions have
no such bound and may be heavily skewed towards one fund or investor. They are aggregated before any window
function, and joined only through ``joins.join_lookup``.
"""
