"""An alternating Feistel network that implements a keyed permutation of mixed-radix numbers as a Spark expression."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUM_ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A permutation determined by ``key``. Set ``inverse`` to get the inverse permutation."""

    key: str = field(repr=False)
    inverse: bool = False

    def permute(self, symbols: Column, radices: Column, tweak: Column) -> Column:
        """Map an array of symbols, each less than its radix, to another such array. Each tweak selects its own permutation.

        The two halves of the network are the even and the odd positions. Each round derives values from a keyed SHA-256
        of one half and adds them to the other, element-wise and modulo the radix. This is a bijection for any radices,
        so no cycle walking is needed. A position with radix 1 is always 0.
        """
        round_numbers = list(range(_NUM_ROUNDS))[:: -1 if self.inverse else 1]
        sign = -1 if self.inverse else 1

        def run_rounds(params: Column) -> Column:
            def apply_round(state: Column, round_no: Column) -> Column:
                unchanged_half = F.filter(
                    state, lambda _, index: index % 2 != round_no % 2
                ).cast("array<string>")
                digest = F.sha2(
                    F.concat_ws(
                        ",", params.subkey, round_no.cast("string"), unchanged_half
                    ),
                    256,
                )
                return let(
                    digest,
                    lambda seed: F.transform(
                        state, lambda s, index: shift_symbol(s, index, round_no, seed)
                    ),
                )

            def shift_symbol(
                symbol: Column, index: Column, round_no: Column, seed: Column
            ) -> Column:
                radix = params.radices[index]
                shifted = F.pmod(
                    symbol + sign * F.pmod(F.xxhash64(seed, index), radix), radix
                )
                return F.when(index % 2 == round_no % 2, shifted).otherwise(symbol)

            return F.aggregate(
                F.lit(round_numbers), symbols.cast("array<long>"), apply_round
            )

        subkey = F.sha2(F.concat(F.sha2(F.lit(self.key), 256), tweak), 256)
        return let(
            F.struct(subkey.alias("subkey"), radices.alias("radices")), run_rounds
        )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once. Spark would otherwise re-evaluate it at every reference."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]
