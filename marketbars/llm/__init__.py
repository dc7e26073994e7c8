"""Prepare a text corpus for training language models: filter, deduplicate, scrub, shard and pack it.

Each operator takes a DataFrame with `doc_id bigint` and `text string`. Unless its docstring says otherwise:

- each input row produces one output row, and rows with a null or duplicate `doc_id` get no special handling;
- null text is treated as empty, and remains null wherever text is returned;
- text is never truncated, regardless of length;
- other columns pass through, except that an output column overwrites an input column of the same name;
- empty input produces an empty result with the usual schema.

Intermediate tables are written under `spark.checkpoint.dir`, so completed steps survive executor loss. To clean
them up afterwards, compute and write the result inside `marketbars.sinks.folders.scratch`.

Embedding operators use a different input schema, described in `vectors`.
"""
