"""Default storage layout of the weather-station archive and the web crawl.

Every job takes these as parameters; the values here are the defaults used
when a caller gives none.
"""

# Roots of the three copies of the archive, each holding {year}/{name} files.
SOURCE_ROOT = "ftp://ftp.wx-mirror.invalid/pub/data"
PRIMARY_ROOT = "s3://wx-archive/archive/data"
REPLICA_ROOT = "s3://wx-archive/archive/tmp/data_validation"

# Buckets of the object-store listing and key prefixes inside them.
ARCHIVE_BUCKET = "wx-archive"
CRAWL_BUCKET = "open-crawl"
ARCHIVE_PREFIX = "archive/"
PRIMARY_PREFIX = "archive/data/"
REPLICA_PREFIX = "archive/tmp/data_validation/"
CRAWL_PREFIX = "crawl-data/"

# Chunk manifests: archive/tmp/chunks/chunks_{n}.json, n a decimal number.
MANIFEST_KEY_PATTERN = r"^archive/tmp/chunks/chunks_([0-9]+)\.json$"

# Index CSV files written for the source server and the two stored copies.
SOURCE_INDEX_PREFIX = "archive/index_source/"
STORE_INDEX_PREFIX = "archive/index_store/"
REPLICA_INDEX_PREFIX = "archive/tmp/index_store/"
INDEX_HEADER = "year,bytes,path"

# Year directories of the archive, both ends inclusive.
FIRST_YEAR = 1901
LAST_YEAR = 2017

# Target size of one transfer chunk in bytes.
CHUNK_BYTES = 1_000_000_000
