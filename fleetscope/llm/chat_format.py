"""Chat records of any known layout as text for training.

Records come as JSON in the layouts that data sets use: prompts with answers,
instructions with inputs, lists of messages.  The paths of all nested fields
are hashed to a fingerprint, and the fingerprint selects a mapping that says
where the turns are.  Turns are then written with a template whose control
strings can't occur in their texts.
"""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F

TURNS = "array<struct<role:string,text:string>>"
#: Texts in records may be as long as a column value.
READ = {"maxStringLen": str(2 ** 31 - 1)}
#: Records of more bytes are told by their fields alone, since VARIANT holds
#: neither strings above 20 million characters nor records above 128 MiB.
LONG = 16_000_000


@dataclass(frozen=True)
class Layout:
    """Where a layout keeps its turns: either ``fields``, pairs of a field and
    its role, or ``messages``, a list with a role and a text field in each
    entry.  ``roles`` renames roles to canonical ones."""

    fields: tuple = ()
    messages: str = None
    role: str = None
    text: str = None
    roles: dict = field(default_factory=dict)

    def paths(self) -> str:
        if self.messages:
            return f"{self.messages}<{','.join(sorted([self.role, self.text]))}>"
        return ",".join(sorted(name for name, _ in self.fields))

    def turns(self, record: Column) -> Column:
        if self.messages:
            kind = f"`{self.messages}` array<struct<`{self.role}`:string,`{self.text}`:string>>"
            names = F.create_map(*[F.lit(x) for pair in self.roles.items() for x in pair]) if self.roles else None

            def turn(m):
                role = m[self.role]
                return F.struct((F.coalesce(names[role], role) if self.roles else role).alias("role"),
                                m[self.text].alias("text"))
            return F.transform(F.from_json(record, kind, READ)[self.messages], turn)
        read = F.from_json(record, ", ".join(f"`{name}` string" for name, _ in self.fields), READ)
        parts = F.transform(F.array(read), lambda r: F.array(
            *[F.struct(F.lit(role).alias("role"), r[name].alias("text")) for name, role in self.fields]))
        return parts[0]


LAYOUTS = [
    Layout(fields=(("prompt", "user"), ("response", "assistant"))),
    Layout(fields=(("prompt", "user"), ("completion", "assistant"))),
    Layout(fields=(("question", "user"), ("answer", "assistant"))),
    Layout(fields=(("instruction", "user"), ("output", "assistant"))),
    Layout(fields=(("instruction", "system"), ("input", "user"), ("output", "assistant"))),
    Layout(messages="messages", role="role", text="content"),
    Layout(messages="conversations", role="from", text="value", roles={"human": "user", "gpt": "assistant"}),
]


def without_texts(record: Column) -> Column:
    """A JSON record whose strings are empty, names of fields excepted."""
    plain = F.regexp_replace(record, r'\\["\\]', "")  # now each quote opens or closes a string
    return F.regexp_replace(plain, r'"([^"]*+)"(\s*+:)|"[^"]*+"', '"$1"$2')


def field_paths(record: Column) -> Column:
    """Nested field names of a JSON record in sorted order, without types:
    ``messages<content,role>``.  Null for text that isn't JSON."""
    short = F.when(F.octet_length(record) > LONG, without_texts(record)).otherwise(record)
    schema = F.schema_of_variant(F.try_parse_json(short))
    bare = F.regexp_replace(schema, r": (?:[A-Z_]+(?:\(\d+,\d+\))?(?=[,>]))", "")
    return F.regexp_replace(F.regexp_replace(bare, r"^OBJECT<|>$|\s", ""), r":ARRAY<OBJECT<([^<>]*)>>?", "<$1>")


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def canonical_turns(records: DataFrame, layouts: list = LAYOUTS) -> DataFrame:
    """``records`` (record: JSON) with ``layout``, the fingerprint, and
    ``turns``, an array of role and text.  A layout without mapping, and a
    record that isn't JSON, keeps its row with null turns."""
    marked = records.withColumn("layout", fingerprint(field_paths(F.col("record"))))
    turns = F.lit(None).cast(TURNS)
    for layout in layouts:
        turns = F.when(F.col("layout") == fingerprint(F.lit(layout.paths())), layout.turns(F.col("record"))).otherwise(turns)
    return marked.withColumn("turns", turns)


#: A turn is ``<s>[INST]role[/INST]text</s>``.
OPEN, ROLE_ENDS, CLOSE = "<s>[INST]", "[/INST]", "</s>"
_CONTROL = r"([<\[])(?=/?(?:s>|INST\]))"


def escaped(text: Column) -> Column:
    """Text without control strings: a backslash parts their first two
    characters, and backslashes are doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), _CONTROL, r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(turns: Column) -> Column:
    """Segments of a conversation in order: text, and whether loss is taken on
    it.  Only what assistants say is under the loss mask.  Null texts and roles
    count as empty."""
    def segments(t):
        role, text = (F.coalesce(t[name], F.lit("")) for name in ("role", "text"))
        return F.array(
            F.struct(F.concat(F.lit(OPEN), escaped(role), F.lit(ROLE_ENDS)).alias("text"), F.lit(False).alias("loss")),
            F.struct(escaped(text).alias("text"), (role == "assistant").alias("loss")),
            F.struct(F.lit(CLOSE).alias("text"), F.lit(False).alias("loss")))
    return F.flatten(F.transform(turns, segments))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def turns_of(formatted: Column) -> Column:
    """The turns of a formatted conversation, read back from its text."""
    parts = F.split(formatted, CLOSE, -1)

    def turn(part):
        both = F.split(F.substring(part, F.lit(len(OPEN) + 1), F.length(part)), r"\[/INST\]", 2)
        return F.struct(unescaped(both[0]).alias("role"), unescaped(both[1]).alias("text"))
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def format_conversations(records: DataFrame) -> DataFrame:
    """``records`` (record: JSON) with turns, ``segments`` and ``formatted``.
    All other columns stay; records without a known layout have nulls."""
    return (canonical_turns(records).withColumn("segments", format_turns(F.col("turns")))
            .withColumn("formatted", formatted_text(F.col("segments"))))


def formatted_digests(records: DataFrame) -> DataFrame:
    """Digests of formatted conversations (conv_id, record), read back from the
    formatted text and its loss mask: conv_id, n_turns, turns_sha256,
    loss_chars, loss_sha256, formatted_chars."""
    back = format_conversations(records).select(
        "conv_id", turns_of(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"),
        F.length("formatted").alias("chars"))
    line = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(line, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.col("chars").cast("long").alias("formatted_chars"))
