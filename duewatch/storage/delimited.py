"""CSV reader and writer options for lossless round trips.

Files have a header, LF line endings and RFC 4180 quoting. Null is an unquoted empty field and ''
is a quoted one. Leading and trailing spaces, quotes, line breaks and microseconds are preserved.
"""

import uuid

_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {**_CSV_DIALECT, "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Spark reads a field that equals `nullValue` as null even when it is quoted, which by default
# turns '' into null. With a sentinel that appears in no file, only unquoted empty fields are null.
READ_OPTIONS = {**_CSV_DIALECT, "multiLine": "true", "nullValue": uuid.uuid4().hex}
