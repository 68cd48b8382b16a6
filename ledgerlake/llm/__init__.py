"""Operators that prepare text corpora: filtering, de-duplication, scanning, counting and mixing."""
