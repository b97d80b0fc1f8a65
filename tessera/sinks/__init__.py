"""Writers: files, exports, tables, partition replacement and keyed upserts."""
