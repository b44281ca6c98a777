"""Customer and cart jobs: pricing, stock, client accounts and invoicing."""
