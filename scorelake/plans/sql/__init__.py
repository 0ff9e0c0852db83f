"""What the named queries return, stated plainly in DuckDB SQL over views of the source tables.

The statements are written for clarity rather than for scale. The tests compare the queries with them.
"""

from datetime import datetime
from importlib import resources

from scorelake.functions.times import TimeWindow
from scorelake.plans.defaults import AS_OF, NOW


def statement(
    name: str, bounds: tuple[str, str] | None = None, until: datetime | None = None
) -> str:
    """The statement in ``<name>.sql``, for the input within two load ``bounds``, before ``until``, or all of it."""
    return with_shared_definitions(_read(name), bounds, until)


def with_shared_definitions(
    select: str, bounds: tuple[str, str] | None = None, until: datetime | None = None
) -> str:
    """Make a complete statement of one that uses the definitions in ``shared.sql``."""
    since = None
    if bounds:
        window = TimeWindow.parse(*bounds)
        since, until = window.start, window.end
    text = f"{_read('shared')}SELECT * FROM (\n{select}\n)"
    return text.format(
        since=since or "-infinity", until=until or "infinity", as_of=AS_OF, now=NOW
    )


def _read(name: str) -> str:
    return (
        resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    )
