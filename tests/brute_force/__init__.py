"""Unoptimized pure-Python reference implementations of the queries. They share no code with the library.

Each takes a dict of tables, as lists of dicts, and yields tuples in the query's column order.
Timestamps are represented as epoch microseconds.
"""

import inspect

from tests.brute_force import configs, files, responses, stored, topics, updates

REFERENCE_IMPLEMENTATIONS = {
    name.removeprefix("expected_"): function
    for module in (configs, files, responses, stored, topics, updates)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if name.startswith("expected_")
}
