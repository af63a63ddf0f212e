"""Format-preserving keyed permutations, implemented as column expressions."""

import hashlib
import string
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.llm.columns import bind, interleave

_ROUNDS = 10
# Each character maps to one from the same alphabet: digits, ASCII letters or accented letters.
_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "ẞÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞŸ",
)
_ALPHABET_PATTERN = f"[{''.join(_ALPHABETS)}]"


@dataclass(frozen=True)
class Feistel:
    """A Feistel network over mixed-radix numbers.

    The two halves are the digits at even and odd positions. Each round adds an offset to every
    digit of one half, modulo its radix, derived from the SHA-256 of the key and the other half.
    Rounds are invertible, so the network is a permutation of the input domain.
    """

    key: str = field(repr=False)

    @classmethod
    def derive(cls, secret: str, purpose: str) -> "Feistel":
        """Derive an independent permutation from `secret` for each `purpose`."""
        return cls(hashlib.sha256(f"{purpose}\n{secret}".encode()).hexdigest())

    def digits(self, digits: Column, radices: Column) -> Column:
        """Apply the permutation to an array of integers, each in the range [0, radix)."""

        def apply_rounds(bound_radices: Column) -> Column:
            rounds = F.sequence(F.lit(1), F.lit(_ROUNDS))
            initial_state = digits.cast("array<bigint>")
            return F.aggregate(
                rounds,
                initial_state,
                lambda state, n: self._round(state, bound_radices, n),
            )

        return bind(radices, apply_rounds).cast("array<int>")

    def characters(self, text: Column) -> Column:
        """Apply the permutation to the digits and Latin letters of `text`.

        Other characters and letter case are preserved and do not affect the substitution.
        """

        def permute_symbols(symbols: Column) -> Column:
            indices = F.transform(
                symbols, lambda s: F.instr(s["alphabet"], s["symbol"]) - 1
            )
            radices = F.transform(symbols, lambda s: F.length(s["alphabet"]))
            permuted = self.digits(indices, radices)
            return F.zip_with(
                symbols, permuted, lambda s, i: F.substring(s["alphabet"], i + 1, 1)
            )

        symbols = F.transform(
            F.regexp_extract_all(text, F.lit(_ALPHABET_PATTERN), 0), _with_alphabet
        )
        return interleave(
            F.split(text, _ALPHABET_PATTERN), bind(symbols, permute_symbols)
        )

    def _round(self, state: Column, radices: Column, round_number: Column) -> Column:
        def is_fixed(position: Column) -> Column:
            return (position + round_number) % 2 == 0

        def shift_digit(seed: Column, digit: Column, position: Column) -> Column:
            shifted = (
                digit + F.shiftrightunsigned(F.xxhash64(seed, position), 2)
            ) % radices[position]
            return F.when(is_fixed(position), digit).otherwise(shifted)

        fixed_half = F.filter(state, lambda _, position: is_fixed(position))
        message = F.concat(F.array(round_number), radices, fixed_half).cast(
            "array<string>"
        )
        digest = F.sha2(F.concat_ws(",", F.lit(self.key), message), 256)
        return bind(
            digest,
            lambda seed: F.transform(state, lambda d, i: shift_digit(seed, d, i)),
        )


def _with_alphabet(symbol: Column) -> Column:
    matching_alphabet = F.filter(
        F.lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(symbol)
    )[0]
    return F.struct(symbol.alias("symbol"), matching_alphabet.alias("alphabet"))
