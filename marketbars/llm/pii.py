"""Pseudonymise personal data (PII) with keyed, format-preserving surrogates.

All values of one kind and format, such as female given names in Cyrillic, form a numbered domain. A keyed Feistel
permutation maps each value to a position (the `seat` column) on a ring, and its surrogate is the value at the next
position. No value maps to itself, and the mapping is one-to-one and consistent across documents without a lookup table.

A surrogate can still collide with a real value elsewhere in the corpus. A self-join on positions detects these
collisions, and the affected values are matched by rank to positions that are neither real values nor already assigned.
This step only shuffles and persists positions, never the values themselves.
"""

import math
from collections.abc import Mapping
from functools import partial
from hashlib import sha256, shake_256

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_list, expr, inline

from marketbars.llm.person_names import learn_given_names, build_name_pools
from marketbars.llm.pii_entities import Entity, detect_entities
from marketbars.llm.tables import ROW_KEY, join_on_row_key, save, with_row_key
from marketbars.llm.texts import REWRITTEN_COLUMN, annotate, replace_texts, apply_edits
from marketbars.operators.blocks import with_row_positions

MAX_RING_SIZE = 1 << 60
FEISTEL_PASSES = 10

_POSITIONS_PER_ROW = 4096
_COLLISION_STEPS = "_marketbars_redraws"
_POSITIONS_SCHEMA = "seats array<struct<ring:bigint,seat:bigint,size:bigint>>"
_ENTITY_TYPE = (
    "struct<kind:string,start:int,end:int,surrogate:string,real_elsewhere:boolean>"
)
_REPLACEMENT_SCHEMA = (
    f"{REWRITTEN_COLUMN} string, n_entities int, entities array<{_ENTITY_TYPE}>"
)


def replace_personal_data(
    docs: DataFrame, key: str, *, given_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Replace names, street, e-mail and IP addresses, and phone, card, account and social security numbers.

    Surrogates preserve gender, script, case and punctuation, and valid checksums stay valid. Adds `n_entities` and
    `entities`, which holds each entity's `kind`, `start` and `end` character offsets in the input, and `surrogate`.
    Anyone with `key` can reverse the replacement. `given_names` lists given names by script and gender and defaults to
    the result of `learn_given_names`. All other words in a name are replaced letter by letter.

    A surrogate never equals a real value in the corpus as long as its domain has unused values. If over half of a
    domain occurs in the corpus, as with common given names, collisions are unavoidable. Those surrogates are flagged
    `real_elsewhere` and are still unique.

    Texts without entities, including null and empty ones, are unchanged. E-mail addresses are replaced in full
    regardless of length. Duplicate rows and rows without an id are processed normally. Empty input gives empty output.
    Existing columns with the same names as the added columns are overwritten.
    """
    if not key:
        raise ValueError("a key is required")
    secret = sha256(key.encode()).digest()
    pools = build_name_pools(given_names or learn_given_names(docs))
    docs = with_row_key(docs)
    doc_positions = annotate(
        docs.select(ROW_KEY, "text"),
        partial(_list_positions, secret, pools),
        _POSITIONS_SCHEMA,
    )
    mentions = save(doc_positions.select(ROW_KEY, inline("seats")))
    collision_steps = (
        mentions.join(_resolve_collisions(mentions), ["ring", "seat"])
        .groupBy(ROW_KEY)
        .agg(collect_list(array("ring", "seat", "step")).alias(_COLLISION_STEPS))
    )
    docs_with_steps = join_on_row_key(docs, save(collision_steps), "left")
    replaced = annotate(
        docs_with_steps,
        partial(_replace, secret, pools),
        _REPLACEMENT_SCHEMA,
        col(_COLLISION_STEPS),
    )
    return replace_texts(replaced, col(REWRITTEN_COLUMN)).drop(_COLLISION_STEPS)


def _resolve_collisions(mentions: DataFrame) -> DataFrame:
    """Assign a free position to each value whose default surrogate collides with a real value.

    Returns `ring`, `seat` and the offset `step` to the free position, which is 1 if none is left.
    """
    positions = mentions.select("ring", "seat", "size").distinct()
    occupied = positions.selectExpr("ring", "seat AS target", "true AS collides")
    targets = save(
        positions.withColumn("target", expr("(seat + 1) % size")).join(
            occupied, ["ring", "target"], "left"
        )
    )
    collisions = targets.filter("collides").select("ring", "seat", "size")
    if collisions.isEmpty():
        return collisions.selectExpr("ring", "seat", "1L AS step")

    # Each value occupies at most two positions, so for a ring with n values the first 2n include enough free ones.
    ring_stats = targets.groupBy("ring").agg(
        expr("least(2 * count(*), max(size)) AS seats"), expr("any(collides) AS due")
    )
    chunks = ring_stats.filter("due").selectExpr(
        "*", f"explode(sequence(0L, seats - 1, {_POSITIONS_PER_ROW}L)) AS first"
    )
    candidates = chunks.repartition("ring", "first").selectExpr(
        "ring",
        f"explode(sequence(first, least(first + {_POSITIONS_PER_ROW}, seats) - 1)) AS target",
    )
    free = candidates.join(
        targets.selectExpr("ring", "explode(array(seat, target)) AS target"),
        ["ring", "target"],
        "anti",
    )
    ranked_free = with_row_positions(save(free), ["ring"], ["target"])
    matched = with_row_positions(collisions, ["ring"], ["seat"]).join(
        ranked_free, ["ring", "place"], "left"
    )
    return save(
        matched.selectExpr(
            "ring", "seat", "coalesce(pmod(target - seat, size), 1) AS step"
        )
    )


class _DomainPosition:
    """An entity's position in the permuted domain of values with the same kind and format."""

    def __init__(self, secret: bytes, entity: Entity) -> None:
        self.entity = entity
        self.tweak = sha256(
            secret
            + " ".join(
                [entity.kind, *(alphabet[0] for alphabet in entity.alphabets)]
            ).encode()
        ).digest()
        number, self.values, self.size = 0, 1, 1
        for symbol, alphabet in zip(entity.symbols, entity.alphabets):
            number = number * len(alphabet) + alphabet.index(symbol)
            self.values = self.values * len(alphabet)
            self.size = self.values if self.values <= MAX_RING_SIZE else self.size
        self.ring_no, self.seat = divmod(
            self._permute(number, range(FEISTEL_PASSES)), self.size
        )
        self.ring = self._noise(FEISTEL_PASSES, self.ring_no, 63)

    def surrogate(self, step: int) -> str:
        """Return the value `step` positions ahead on the ring, rendered in the entity's format."""
        position = self.ring_no * self.size + (self.seat + step) % self.size
        number = self._permute(position, range(FEISTEL_PASSES)[::-1])
        symbols = []
        for alphabet in reversed(self.entity.alphabets):
            number, symbol_idx = divmod(number, len(alphabet))
            symbols.append(alphabet[symbol_idx])
        return self.entity.render(symbols[::-1])

    def _permute(self, number: int, rounds: range) -> int:
        """Apply a Feistel network, cycle walking until the result is in range. Reversing `rounds` inverts it."""
        half_bits = math.ceil(self.values.bit_length() / 2)
        while True:
            left, right = divmod(number, 1 << half_bits)
            for round_idx in rounds:
                left, right = right, left ^ self._noise(round_idx, right, half_bits)
            if (number := right << half_bits | left) < self.values:
                return number

    def _noise(self, tag: int, number: int, bits: int) -> int:
        digest = shake_256(b"%b%c%x" % (self.tweak, tag, number)).digest(bits // 8 + 1)
        return int.from_bytes(digest) % (1 << bits)


def generate_surrogate(
    secret: bytes, entity: Entity, steps: Mapping[tuple[int, int], int]
) -> tuple[str, bool]:
    """Return an entity's surrogate and whether it may equal a real value elsewhere in the corpus.

    `steps` maps each colliding `(ring, seat)` to the offset of its surrogate.
    """
    position = _DomainPosition(secret, entity)
    step = steps.get((position.ring, position.seat))
    parts = [(part, *generate_surrogate(secret, part, steps)) for part in entity.parts]
    rendered = apply_edits(
        position.surrogate(step or 1),
        ((part.start, part.end, surrogate) for part, surrogate, _ in parts),
    )
    return rendered, step == 1 and all(is_real for *_, is_real in parts)


def _list_positions(secret: bytes, pools: Mapping, texts: list[bytes]) -> dict:
    def get_positions(text: bytes) -> list[tuple[int, int, int]]:
        entities = detect_entities(text.decode(errors="replace"), pools)
        positions = (
            _DomainPosition(secret, mention)
            for entity in entities
            for mention in (entity, *entity.parts)
        )
        return sorted(
            {(position.ring, position.seat, position.size) for position in positions}
        )

    return {"seats": list(map(get_positions, texts))}


def _replace(
    secret: bytes, pools: Mapping, texts: list[bytes], redraws: list[list | None]
) -> list[dict]:
    rows = []
    for encoded, collisions in zip(texts, redraws):
        text, steps = encoded.decode(errors="replace"), {
            (ring, position): step for ring, position, step in collisions or ()
        }
        entities = [
            (
                entity.kind,
                entity.start,
                entity.end,
                *generate_surrogate(secret, entity, steps),
            )
            for entity in detect_entities(text, pools)
        ]
        rewritten = (
            apply_edits(text, (edit for _, *edit, _ in entities)) if entities else None
        )
        rows.append(
            {
                REWRITTEN_COLUMN: rewritten,
                "n_entities": len(entities),
                "entities": entities,
            }
        )
    return rows
