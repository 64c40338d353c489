"""Load identifiers that let tables detect already ingested batches, making writes idempotent."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Load:
    """A batch identifier. Successive batches from a ``source`` must have increasing numbers."""

    source: str
    number: int = 0
