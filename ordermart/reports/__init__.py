"""Sales, product, customer and fulfilment reports."""
