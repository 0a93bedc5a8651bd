"""Explicit schemas for every JSON document the jobs read.

Nothing is inferred: inference costs a full pass over the input and gives a
schema that changes with the data. Numeric match fields are read as ``long``;
a value of the wrong JSON type (a string, a fraction) becomes NULL in that
field only, because Spark's JSON reader returns partial results.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_STR = T.StringType()
_BOOL = T.BooleanType()

# Participant fields of a match ``info`` object, in API order.
PARTICIPANT_TYPES: dict[str, T.DataType] = {
    "participantId": _LONG,
    "puuid": _STR,
    "summonerName": _STR,
    "teamId": _LONG,
    "championId": _LONG,
    "championName": _STR,
    "role": _STR,
    "teamPosition": _STR,
    "win": _BOOL,
    "kills": _LONG,
    "deaths": _LONG,
    "assists": _LONG,
    "goldEarned": _LONG,
    **{f"item{k}": _LONG for k in range(7)},
}

ITEM_SLOTS = [f"item{k}" for k in range(7)]

BAN = T.StructType([T.StructField("championId", _LONG), T.StructField("pickTurn", _LONG)])

TEAM_TYPES: dict[str, T.DataType] = {
    "teamId": _LONG,
    "win": _BOOL,
    "bans": T.ArrayType(BAN),
}

MATCH_TYPES: dict[str, T.DataType] = {
    "gameId": _LONG,
    "platformId": _STR,
    "gameCreation": _LONG,
    "gameDuration": _LONG,
    "gameVersion": _STR,
    "gameMode": _STR,
    "mapId": _LONG,
    "queueId": _LONG,
}


def match_schema(
    top: list[str] | None = None,
    participant: list[str] | None = None,
    team: list[str] | None = None,
) -> T.StructType:
    """Schema of a match ``info`` object holding only the named fields.

    ``gameId`` is always present, since it decides whether a line is a match.
    ``participant`` / ``team`` of ``None`` leave the array out; an empty list
    is not allowed. Reading only what a job uses lets the JSON parser skip the
    rest of each line without building values for it.
    """
    names = ["gameId"] + [n for n in (top or []) if n != "gameId"]
    fields = [T.StructField(n, MATCH_TYPES[n]) for n in names]
    if participant is not None:
        fields.append(
            T.StructField(
                "participants",
                T.ArrayType(T.StructType([T.StructField(n, PARTICIPANT_TYPES[n]) for n in participant])),
            )
        )
    if team is not None:
        fields.append(
            T.StructField(
                "teams", T.ArrayType(T.StructType([T.StructField(n, TEAM_TYPES[n]) for n in team]))
            )
        )
    return T.StructType(fields)


# Fields the champion and item counters need, and nothing else.
COUNTER_MATCH = match_schema(
    participant=["championId", "championName", "role", *ITEM_SLOTS],
    team=["win", "bans"],
)

CHAMPION_CATALOG = T.StructType(
    [
        T.StructField(
            "data",
            T.MapType(
                _STR,
                T.StructType([T.StructField("key", _STR), T.StructField("tags", T.ArrayType(_STR))]),
            ),
        )
    ]
)

ITEM_CATALOG = T.StructType(
    [T.StructField("data", T.MapType(_STR, T.StructType([T.StructField("name", _STR)])))]
)

LADDER = T.StructType(
    [
        T.StructField("tier", _STR),
        T.StructField("entries", T.ArrayType(T.StructType([T.StructField("summonerName", _STR)]))),
    ]
)

# Stored warehouse tables, columns in order.
CHAMPIONS = T.StructType(
    [
        T.StructField("id", _LONG),
        T.StructField("name", _STR),
        T.StructField("duo", _LONG),
        T.StructField("pick", _LONG),
        T.StructField("win", _LONG),
        T.StructField("ban", _LONG),
        T.StructField("class1", _STR),
        T.StructField("class2", _STR),
    ]
)
ITEMS = T.StructType(
    [T.StructField("championId", _LONG), T.StructField("itemId", _LONG), T.StructField("pick", _LONG)]
)
ITEM_NAMES = T.StructType([T.StructField("id", _LONG), T.StructField("name", _STR)])
LEDGER = T.StructType([T.StructField("file_name", _STR), T.StructField("count", T.IntegerType())])
COUNTERS = T.StructType(
    [
        T.StructField("kind", _STR),
        T.StructField("id", _LONG),
        T.StructField("name", _STR),
        T.StructField("itemId", _LONG),
        T.StructField("flagged", _LONG),
        T.StructField("rows", _LONG),
    ]
)
BATCHES = T.StructType([T.StructField("batch", _STR), T.StructField("run", _STR)])
CLASSES = T.StructType([T.StructField("id", _LONG), T.StructField("class1", _STR), T.StructField("class2", _STR)])
