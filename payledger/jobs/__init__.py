"""Jobs that modify stored state.

A job stages its changes in a transaction, and the caller decides how to commit it:

    with logged_run(store) as txn:
        sync_transfer_log(txn, transfers, registry, head, run_at)
"""
