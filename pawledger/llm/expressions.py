"""Spark SQL expression builders shared by the corpus operators."""

from pawledger.functions.quoting import literal

WORD = r"[^\x20\x09-\x0D]+"

# A prime larger than any row or block count, so multiplying by it is a bijection modulo that count.
PERMUTING_PRIME = 618_033_988_749_894_923


def word_count(text: str) -> str:
    """Return SQL that counts words delimited by ASCII whitespace, giving 0 for null."""
    return f"bigint(regexp_count(coalesce({text}, ''), {literal(WORD)}))"


def let(name: str, value: str, body: str) -> str:
    """Return SQL for ``body`` with ``name`` bound to ``value``, which is evaluated once even inside a lambda."""
    return f"transform(array({value}), {name} -> {body})[0]"


def permute_index(index: str, count: str, salt: str) -> str:
    """Return SQL that maps ``index`` through an affine permutation of ``0 .. count - 1``, scattering adjacent values."""
    return f"bigint(pmod(CAST({index} AS decimal(18)) * {PERMUTING_PRIME}BD + xxhash64({salt}), {count}))"
