SELECT policy_no, holder_doc, regexp_replace(holder_doc, '[^0-9]', '', 'g') AS digits FROM policy_master
