"""Plain SQL statements of what the jobs compute.

Beside most jobs lies a `.sql` file, in DuckDB's dialect, that says the same thing in the most
direct way and with no regard for scale. The tests hold each job to it.
"""

import re
from pathlib import Path

DEFINITIONS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_definition_sql(name: str) -> str:
    """Return a definition as one statement over the source tables.

    The definitions that a file names in its `-- uses:` line are put in front of it.
    """
    steps = ",\n".join(
        f"{step} AS (\n{text})" for step, text in _resolve_ctes(name).items()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def _resolve_ctes(name: str) -> dict[str, str]:
    text = DEFINITIONS[name].read_text(encoding="utf-8")
    steps: dict[str, str] = {}
    for line in _USES_PATTERN.findall(text):
        for used in line.split(", "):
            steps.update(_resolve_ctes(used))
    return {**steps, name: text}
