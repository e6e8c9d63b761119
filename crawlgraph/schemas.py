"""Fixed schemas of the collection's tables.

Parsed captures keep every field as a nullable string (length, code and date
included) because the archive parser stores them as text; dates order as
``yyyyMMddHHmmss`` strings.
"""

from pyspark.sql import types as T

S = T.StringType()

OUTLINK = T.StructType([T.StructField("url", S), T.StructField("text", S)])

#: Fields of a parsed capture, in stored order.
CAPTURE_FIELDS = ["url", "digest", "title", "keywords", "description", "length", "code",
                  "content", "boiled", "type", "date", "errorMessage", "outlinks"]

CAPTURE = T.StructType(
    [T.StructField(name, S) for name in CAPTURE_FIELDS[:-1]]
    + [T.StructField("outlinks", T.ArrayType(OUTLINK))]
)

#: Metadata columns a deduplicated document takes from its digest's winner.
DOCUMENT_META = ["title", "keywords", "description", "length", "code", "content", "boiled", "type"]

DEDUP = T.StructType(
    [T.StructField("url", S), T.StructField("digest", S)]
    + [T.StructField(name, S) for name in DOCUMENT_META]
    + [T.StructField("date", T.ArrayType(S))]
)

DOCUMENT = T.StructType(DEDUP.fields + [T.StructField("boost", T.DoubleType()),
                                        T.StructField("collection", S)])

LINK_GRAPH = T.StructType([T.StructField(c, S) for c in
                           ["src", "src_host", "src_domain", "dest", "dest_host", "dest_domain"]])

ARCHIVE_FILE = T.StructType([
    T.StructField("path", S),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

SUFFIX_LINES = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("line", S)])

PARSED_JSON = T.StructType([T.StructField("key", S), T.StructField("value", S)])

#: Fields of the index postings table.
POSTING = T.StructType([
    T.StructField("term", S), T.StructField("field", S), T.StructField("url", S),
    T.StructField("digest", S), T.StructField("tf", T.LongType()),
    T.StructField("positions", T.ArrayType(T.IntegerType())),
    T.StructField("boost", T.DoubleType()),
])
