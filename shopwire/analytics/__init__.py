"""Business reports on the event tables, implemented as DataFrame transformations.

Unless a report states otherwise, strings are compared exactly, nulls form their own group, rows are
not deduplicated, dates are in UTC, and an order means the current row for its ``order_id``.
"""
