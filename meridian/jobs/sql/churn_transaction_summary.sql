SELECT * FROM txn
