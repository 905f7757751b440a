"""SQL statements of what some jobs compute, for checking them with another engine.

Each ``<name>.sql`` states in plain SQL (DuckDB dialect) the result of the job
of the same name in :mod:`emberline.plans.jobs`, over views named after the
stored tables, for the default run date. ``{name}`` in a statement stands for
another one.
"""

from __future__ import annotations

import re
from importlib import resources


def statements() -> dict[str, str]:
    """Every statement by job name."""
    folder = resources.files(__package__)
    texts = {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
    return {name: re.sub(r"\{([a-z]\w*)\}", lambda m: texts[m[1]].rstrip() + "\n", text)
            for name, text in texts.items()}
