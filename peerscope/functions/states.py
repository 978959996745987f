"""BGP session states."""

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at, upper

from peerscope.functions.text import trim_whitespace

ESTABLISHED = "ESTABLISHED"

# States plotted in charts. A state's code is its index in this tuple.
CHARTED_STATES = ("IDLE", "ACTIVE", ESTABLISHED)

# States counted in the poll histogram.
TRACKED_STATES = (
    "established",
    "active",
    "connect",
    "init",
    "idle",
    "openconfirm",
    "opensent",
)


def normalized_state(state: Column | str) -> Column:
    """Trim and upper-case a state."""
    return upper(trim_whitespace(state))


def state_code(state: Column | str) -> Column:
    """Return 0 for IDLE, 1 for ACTIVE, 2 for ESTABLISHED and null for any other state."""
    codes = create_map(
        *(
            lit(item)
            for code, name in enumerate(CHARTED_STATES)
            for item in (name, code)
        )
    )
    return try_element_at(codes, state)
