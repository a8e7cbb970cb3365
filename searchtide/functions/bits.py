"""Boolean flags packed into an integer bitmask, so they shuffle and merge as a single column."""

from collections.abc import Iterable, Mapping


class BitSet:
    """Maps up to 31 flag names to bits. Aggregate the resulting bitmasks with `bit_or`."""

    def __init__(self, names: Iterable[str]) -> None:
        self.bits = {name: 1 << position for position, name in enumerate(names)}

    def pack(self, conditions: Mapping[str, str]) -> str:
        """Return SQL for a bitmask of the flags whose condition is true."""
        return " | ".join(
            f"if({cond}, {self.bits[name]}, 0)" for name, cond in conditions.items()
        )

    def holds(self, bitmask: str, name: str) -> str:
        """Return a SQL predicate that checks whether the named flag is set in `bitmask`."""
        return f"({bitmask} & {self.bits[name]}) != 0"
