SELECT DISTINCT packageid, popid FROM dataset_sites SEMI JOIN datasets USING (packageid)
