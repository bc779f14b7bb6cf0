"""Name → runnable library query, for the queries the library runs on the raw tables alone."""

from __future__ import annotations

from starmart.plans import audits, insights, jobs, reports, segmentation, star_tables

MODULES = (audits, reports, segmentation, star_tables, insights, jobs)


def library_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", "") == module.__name__:
            return fn
    return None
