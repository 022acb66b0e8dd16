-- The main languages.
SELECT unnest(['cs', 'fi', 'sk']) AS lang
