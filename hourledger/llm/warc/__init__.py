"""Read and write WARC (ISO 28500) web archives, uncompressed or gzipped per record."""

from hourledger.llm.warc.reader import BrokenArchive, read_archives, resolve_revisits
from hourledger.llm.warc.writer import write_archives

__all__ = ["BrokenArchive", "read_archives", "resolve_revisits", "write_archives"]
