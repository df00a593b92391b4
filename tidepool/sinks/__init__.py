"""Writers: text lines, delimited text, chosen formats, buffered stream delivery."""
