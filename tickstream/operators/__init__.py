"""DataFrame-to-DataFrame operators: loading, bars, comparisons, rendering, feed quality."""
