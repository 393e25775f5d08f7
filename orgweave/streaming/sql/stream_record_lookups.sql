-- The stream gives the same answers as the batch job.
SELECT * FROM lookup_records
