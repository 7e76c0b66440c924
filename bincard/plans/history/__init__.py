"""Stock history: the stock card, daily stock levels and FIFO tracing."""
