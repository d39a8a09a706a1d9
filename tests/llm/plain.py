"""Plain Python reference implementations that share no code with the library."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import xxhash

CONTEXT_ORDERS = (1, 2, 3, 4)


def hashed_uniform(*parts: bytes) -> float:
    """Map `parts` to a uniform value between 0 and 1 using Spark's chained xxHash."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return ((state >> 12) + 0.5) / 2**52


def iter_nibbles(text: str) -> Iterator[tuple[list[tuple], str]]:
    """Yield the contexts and bits of each nibble in the encoded text and its end marker."""
    data = b"\xfe" * 4 + text.encode() + b"\xff"
    for offset in range(4, len(data)):
        bits = f"{data[offset]:08b}"
        for start in (0, 4):
            yield [
                (data[offset - order : offset], bits[:start])
                for order in CONTEXT_ORDERS
            ], bits[start:][:4]


def count_nibble_contexts(texts: Iterable[str]) -> dict[tuple, Counter]:
    """Count how often each prefix of up to four bits follows each context."""
    counts = defaultdict(Counter)
    for contexts, bits in (nibble for text in texts for nibble in iter_nibbles(text)):
        for context in contexts:
            counts[context].update(bits[:length] for length in range(5))
    return counts


def clip(value: float, limit: float) -> float:
    return max(-limit, min(value, limit))


def log_odds(prefix_counts: Counter, prefix: str, bit: str) -> float:
    """Return the log-odds of `bit` in one context, quantized to 1/12, or 0 for a rare context."""
    if prefix_counts[""] < 16:
        return 0
    quantized = round(
        12
        * math.log(
            (prefix_counts[prefix + "1"] + 0.4) / (prefix_counts[prefix + "0"] + 0.4)
        )
    )
    return (
        clip(quantized if quantized or prefix else 1, 127)
        * (1 if bit == "1" else -1)
        / 12
    )


def mixer_cost_bits(text: str, counts: dict[tuple, Counter]) -> float:
    """Return the cost of `text` in bits under context mixing and probability refinement.

    The mixer weights and refinements are updated after 32, 128, 384... bytes.
    """
    weight_deltas, refinements, gradients, residuals, bucket_counts = (
        Counter() for _ in range(5)
    )
    total_bits, next_update = 0.0, 32
    for nibble_index, (contexts, bits) in enumerate(iter_nibbles(text)):
        num_active = sum(counts[context][""] >= 16 for context in contexts)
        for bit_index, bit in enumerate(bits):
            inputs = {
                (num_active, nibble_index % 2, bit_index, order): log_odds(
                    counts[context], bits[:bit_index], bit
                )
                for order, context in enumerate(contexts[:num_active])
            }
            mixed_logit = sum(
                (7 * 8 ** k[3] / (8**num_active - 1) + weight_deltas[k]) * x
                for k, x in inputs.items()
            )
            logit = round(8 * clip(mixed_logit, 12)) / 8
            bucket, sign = int(abs(logit)), (logit > 0) - (logit < 0)
            probability = 1 / (1 + math.exp(-logit - sign * refinements[bucket]))
            total_bits -= math.log2(probability)
            gradients.update({key: x * (1 - probability) for key, x in inputs.items()})
            residuals[bucket] += sign * (1 - probability)
            bucket_counts[bucket] += 1
        if nibble_index + 1 == 2 * next_update:
            weight_deltas.update(
                {
                    key: clip(0.002 * gradient, 0.05)
                    for key, gradient in gradients.items()
                }
            )
            refinements.update(
                {
                    bucket: residuals[bucket] / (50 + bucket_counts[bucket])
                    for bucket in bucket_counts
                }
            )
            gradients, residuals, bucket_counts = Counter(), Counter(), Counter()
            next_update += min(32 + 2 * next_update, 256)
    return total_bits
