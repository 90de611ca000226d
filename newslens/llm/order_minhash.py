"""Order MinHash fingerprints: likeness that follows edit distance, in SQL functions only.

A text's k-mers are runs of consecutive words. Scripts written without blanks, and
long runs of other characters without any, give a word for each place: the few
characters from there on. K-mers that repeat are told apart by occurrence. Hashes
deal them into bins; in each bin the smallest ones are chosen, put back into text
order and hashed as a tuple. Two texts agree in a bin only if they share these
k-mers in the same order, so moved or replaced passages count against them, unlike
in plain MinHash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KMER = 2        # words in a k-mer
BIN_BITS = 6    # 64 bins, as many tuples
TUPLE = 2       # k-mers in a tuple
TASK_BYTES = 64 << 20  # text that one task orders, on average
PLACE_BITS = 28  # low bits of a k-mer's number that hold its place in the text

_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
# Up to 32 characters between white space are a word. Elsewhere each character starts one of up to four.
_WHOLE = rf"(?<!\S)[\S&&[^{_UNSPACED}]]{{1,32}}+(?!\S)"
WORDS = rf"(?U)(?=({_WHOLE}|\S{{1,4}}))(?:{_WHOLE}|\S)"
# Texts without a long run, and without characters from where the scripts written without blanks
# lie, need only a split at white space, which is several times as fast.
_MAY_NEED_MORE = r"[^ \n]{33}|[\u0E00-\u1FFF\u2C00-\x{10FFFF}]"


def _bin(kmer: Column) -> Column:
    return F.shiftright(kmer, 64 - BIN_BITS)


def _place(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _numbered(kmers: str) -> Column:
    """The sorted k-mers of a text, each hashed anew with the number of its occurrence, if not the first.

    Equal k-mers are neighbours, so steps of halving length find how far the first one lies back."""
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(PLACE_BITS))])

    def number(kmer: Column, at: Column) -> Column:
        code = F.shiftright(kmer, PLACE_BITS)

        def same(back: Column) -> Column:
            return F.shiftright(F.get(F.col(kmers), at - back), PLACE_BITS) == code

        before = F.aggregate(steps, F.lit(0), lambda back, step: F.when(same(back + step), back + step).otherwise(back))
        return F.when(same(F.lit(1)), _placed(F.xxhash64(code, before), _place(kmer))).otherwise(kmer)

    return F.sort_array(F.transform(kmers, number))


def _placed(code: Column, place: Column) -> Column:
    return F.shiftleft(F.shiftright(code, PLACE_BITS), PLACE_BITS).bitwiseOR(place)


def _words(text: Column) -> Column:
    return F.when(text.rlike(_MAY_NEED_MORE), F.regexp_extract_all(text, F.lit(WORDS), F.lit(1))).otherwise(
        F.array_remove(F.split(text, r"(?U)\s+"), ""))


def _word_run(words: Column, at: Column) -> Column:
    return F.xxhash64(*[F.get(words, at + k) for k in range(KMER)])


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column as an array with one number per filled bin.

    Equal texts have equal fingerprints; a text that is null or has only white space
    has an empty one."""
    words, kmers, numbered, chosen = (f"{name}_{part}" for part in ("words", "kmers", "numbered", "chosen"))
    df = df.withColumn(words, _words(F.coalesce(F.col(text), F.lit(""))))
    # High bits: the k-mer's hash; low bits: its place. Sorting thus brings each bin's
    # k-mers together, smallest hash first, and occurrences of one k-mer in order.
    df = df.withColumn(kmers, F.sort_array(F.transform(
        words, lambda _, at: _placed(_word_run(F.col(words), at), at.cast("long")))))
    df = df.withColumn(numbered, _numbered(kmers))
    df = df.withColumn(chosen, F.filter(numbered, lambda kmer, at: (at < TUPLE)
                                        | (_bin(F.get(F.col(numbered), at - TUPLE)) != _bin(kmer))))

    def tuple_hash(kmer: Column, at: Column) -> Column:
        before, after = F.get(F.col(chosen), at - 1), F.get(F.col(chosen), at + 1)
        code, other = F.shiftright(kmer, PLACE_BITS), F.shiftright(after, PLACE_BITS)
        pair = (F.when(after.isNull() | (_bin(after) != _bin(kmer)), F.xxhash64(code))
                .when(_place(kmer) <= _place(after), F.xxhash64(code, other)).otherwise(F.xxhash64(other, code)))
        number = F.shiftleft(_bin(kmer) + (1 << BIN_BITS - 1), 32 - BIN_BITS).bitwiseOR(
            F.shiftrightunsigned(pair, 32 + BIN_BITS))
        return F.when((at == 0) | (_bin(before) != _bin(kmer)), number)

    return df.withColumn(name, F.array_compact(F.transform(chosen, tuple_hash))).drop(
        words, kmers, numbered, chosen)


def fingerprint_text(fingerprint: str) -> Column:
    """A fingerprint as a string of eight hexadecimal digits per filled bin."""
    return F.array_join(F.transform(fingerprint, lambda n: F.lpad(F.hex(n), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """The share of bins in which two fingerprints agree, from 0 to 1; 1 for two empty ones."""
    bins = F.greatest(F.size(one), F.size(other))
    return F.when(bins == 0, 1.0).otherwise(F.size(F.array_intersect(one, other)) / bins)


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``, a struct of ``columns`` of the next document in descending doc_id order.

    The first document follows the last. Documents without doc_id come last; equal
    doc_ids follow each other by text. Documents are dealt into ranges of doc_id that
    end at existing documents, and whose number follows the size of all texts; each
    range also gets a copy of the document that follows its last one, so no order
    over the whole table is needed."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // TASK_BYTES))
    ranges = 4 * tasks
    shares = [k / ranges for k in range(1, ranges)]
    found = docs.select(F.percentile_approx("doc_id", shares, max(10_000, 20 * ranges)).alias("edges"),
                        F.max("doc_id").alias("last")).first()
    ends = sorted(set(found["edges"] or []))
    edges = F.from_json(F.lit(str(ends)), "array<bigint>")
    doc_id = F.col("doc_id")
    # Steps of halving length find how many ranges end before a document.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(ends).bit_length() or 1))])
    before = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(edges, at + step - 1) < doc_id, at + step).otherwise(at))
    own = F.col("id_range")
    copies = F.array_compact(F.array(
        F.struct(own.alias("range"), F.lit(False).alias("guest")),
        F.when(F.get(edges, own) == doc_id, F.struct((own + 1).alias("range"), F.lit(True).alias("guest"))),
        F.when(doc_id == F.lit(found["last"]), F.struct(F.lit(0).alias("range"), F.lit(True).alias("guest")))))
    dealt = (docs.withColumn("id_range", before).select("*", F.explode(copies).alias("copy"))
             .withColumns({"id_range": F.col("copy.range"), "copy": F.col("copy.guest")})
             .repartition(tasks, "id_range"))
    order = Window.partitionBy("id_range").orderBy("copy", doc_id.desc_nulls_last(), "text")
    following = F.struct(*[F.lead(c).over(order).alias(c) for c in columns])
    return dealt.withColumn("next", following).where("NOT copy").drop("copy", "id_range")


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text and an edited form of it.

    The edited form replaces the last third of the code points by the start of the
    next document (in descending doc_id order). Returns (doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next), one row
    per input row; a null text counts as empty, other columns are ignored."""
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    marked = with_next_document(with_fingerprint(texts, "text", "own"), ["text", "own"])
    size = F.char_length("text")
    third = F.floor(size / 3).cast("int")
    edited = marked.select("doc_id", "own", F.col("next.own").alias("following"), size.alias("n_chars"),
                           F.concat(F.substring("text", F.lit(1), size - third), F.coalesce(
                               F.substring("next.text", F.lit(1), third), F.lit(""))).alias("edited"))
    return with_fingerprint(edited, "edited", "changed").select(
        "doc_id", F.col("n_chars").cast("long"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text("own").alias("fingerprint"), fingerprint_text("changed").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.coalesce("following", F.array().cast("array<bigint>"))).alias("near_next"))
