"""DataFrame-to-DataFrame operators: cleaning, decoding, summaries, audits, stores."""
