"""Reading collections and crawled content; writing the ledger and outbox."""
