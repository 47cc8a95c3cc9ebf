"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface and, at the
end, the ready-made job over the bundled table layout.  Nothing outside this
package imports it.
"""
